from thermotide.cli import main

main()
